"""Pure transformations for the star schema: staging, dimensions and the snapshot fact table."""
