"""DataFrame-to-DataFrame transformations. Operators never modify tables; the jobs handle writes."""
