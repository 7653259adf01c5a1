"""Models for response prediction, demand forecasting, and prescriber and provider comparison."""
