"""Reading and editing worksheets."""
