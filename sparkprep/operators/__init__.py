"""DataFrame operators: lookups, cleansing rules, profiles, distributions, quantiles, spelling."""
