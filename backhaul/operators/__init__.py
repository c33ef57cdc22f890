"""DataFrame-in, DataFrame-out operators that stay parallel under data skew."""
