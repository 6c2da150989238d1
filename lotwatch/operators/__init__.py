"""Generic DataFrame operators with no parcel- or permit-specific logic."""
