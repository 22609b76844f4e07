"""Jobs that turn the JSON invoice topic and uploaded invoice files into tables."""
