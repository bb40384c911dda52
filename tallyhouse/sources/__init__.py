"""Sources: the landing area of delivered feed files and their text rows."""
