"""Jobs that fit models on historical data: factors, embeddings, segments, forecasts and effects."""
