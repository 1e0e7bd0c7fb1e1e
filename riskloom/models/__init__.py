"""Train fraud models with MLlib and score transactions with fitted or saved models."""
