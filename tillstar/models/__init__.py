"""Models fitted on the star schema with fixed seeds. Predictive models use holdout evaluation."""

SEED = 7
