"""Dense networks that map parameters to log spectra: storage, scoring and distributed training."""
