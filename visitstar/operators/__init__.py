"""DataFrame -> DataFrame operators over visits, the lake and the star tables."""
