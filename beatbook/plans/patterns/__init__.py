"""Crime pattern analysis by spatiotemporal proximity or modus operandi (MO)."""
