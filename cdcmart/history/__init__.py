"""Historical views reconstructed from the change log."""
