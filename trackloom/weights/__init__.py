"""Track weights: the number of entries per track. Listeners mark favorites by repeating them."""
