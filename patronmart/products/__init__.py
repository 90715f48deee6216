"""Product analytics: market baskets, purchase sequences and repurchase intervals."""
