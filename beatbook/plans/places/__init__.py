"""Spatial analysis of crime: hot spots and zones, concentration, and patrol centres."""
