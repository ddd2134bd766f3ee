"""Calendar queries."""
