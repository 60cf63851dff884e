"""Copy plans: DataFrames that map source objects to target keys before anything is copied."""
