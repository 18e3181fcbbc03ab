"""Models trained on tracks. Each is saved under an output directory, and the saved copy is used for scoring."""
