"""Machine learning models trained on laboratory results."""
