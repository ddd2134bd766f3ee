"""Reading and writing feed documents."""
