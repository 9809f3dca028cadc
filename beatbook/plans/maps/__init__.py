"""Heat map datasets. Rendering is left to a mapping tool that reads Parquet or GeoJSON."""
