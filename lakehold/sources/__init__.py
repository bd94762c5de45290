"""Sources: landed files and the raw records inside them, parsed into bronze rows."""
