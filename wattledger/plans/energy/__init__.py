"""Energy use over time, by home and by appliance."""
