"""Rating model: company features fitted on the training split, training, scoring and persistence."""
