"""Reports on drug consumption, prescribing and payer answers."""
