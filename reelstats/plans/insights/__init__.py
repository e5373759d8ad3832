"""Dashboard reports on channels, publishing times, content and audience."""
