"""Models trained on audio features: mood clustering, favorite prediction and imputation."""
