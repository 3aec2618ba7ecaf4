"""Text and vector operations for preparing training corpora."""
