"""DataFrame transformations: cleaning, features, outliers, reports and checks."""
