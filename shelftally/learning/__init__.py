"""Models trained on the fact table. Per-product parameters stay in DataFrames throughout."""
