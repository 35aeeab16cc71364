"""Tables, views and data-quality checks for the reporting star schema."""
