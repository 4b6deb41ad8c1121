"""Price readings at hourly tariffs, publish the costs and build cost reports."""
