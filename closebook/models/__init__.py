"""Features and models. Training rows are always selected by label date."""
