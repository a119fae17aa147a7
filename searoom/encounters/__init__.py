"""Detection, classification and analysis of close encounters between vessels."""
