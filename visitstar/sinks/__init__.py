"""Writers for the lake, the star tables, dead letters and stream outputs."""
