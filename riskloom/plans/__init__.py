"""The five batch layers (bronze, silver, gold, scoring, final) and the pipeline that runs them."""
