"""Small MLlib models that impute missing values in profiles and manifests."""
