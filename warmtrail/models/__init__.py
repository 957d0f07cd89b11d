"""Models trained on scores and browsing behaviour."""
