"""Win probability models: configuration, numerical routines, and Spark jobs for training and inference."""
