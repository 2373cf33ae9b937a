"""Column expressions: cleansing, similarity, geometry and hashing."""
