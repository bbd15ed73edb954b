"""Jobs that deploy builds and roll them back."""
