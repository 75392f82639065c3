"""Column expressions for spectral indices, planar geometry, map projections and interpolation."""
