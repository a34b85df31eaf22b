"""Reports built on the models: dashboard datasets, finance, subscriptions, forecast quality and activity."""
