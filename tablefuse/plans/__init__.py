"""The vehicle-theft jobs, composed from the operators."""
