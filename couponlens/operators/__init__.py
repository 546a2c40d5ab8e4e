"""DataFrame-to-DataFrame steps of the coupon jobs."""
