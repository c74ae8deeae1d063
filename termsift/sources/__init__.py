"""Where corpora and stored results come from and go to."""
