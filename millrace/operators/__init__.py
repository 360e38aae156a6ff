"""DataFrame transformations that tolerate key skew, where one key holds a large share of the rows."""
