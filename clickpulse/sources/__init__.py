"""Reading inputs and writing outputs: named tables, ordered line files and topic records."""
