"""Feed loading and the jobs built on bronze rows."""
