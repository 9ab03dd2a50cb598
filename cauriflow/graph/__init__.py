"""Graph analytics on the wallet-to-wallet transfer network."""
