"""Jobs that process streams of text lines."""
