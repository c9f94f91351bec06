"""ML alternatives to the fixed rules. Training and scoring both run on the cluster."""
