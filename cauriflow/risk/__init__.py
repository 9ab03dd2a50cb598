"""Rule-based risk checks on wallets and payments."""
