"""DataFrame-to-DataFrame operators over the landed registry tables."""
