"""Training, validation, explanation and persistence of class-weighted MLlib classifiers."""
