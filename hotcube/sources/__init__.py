"""Reading trip data and writing result text files."""
