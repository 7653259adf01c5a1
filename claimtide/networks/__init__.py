"""Graph analysis of providers linked by clinicians, owners, areas and patients."""
