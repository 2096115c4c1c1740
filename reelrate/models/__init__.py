"""Rating models: additive effects, latent factors and tree ensembles."""
