"""Jobs that analyze and maintain the category system."""
