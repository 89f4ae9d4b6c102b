"""Statistical and machine learning models of asset behaviour and maintenance work."""
