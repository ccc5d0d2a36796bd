"""Migration of the denormalized legacy table to the star schema."""
