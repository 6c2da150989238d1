"""Transform land records into one labelled feature row per parcel and snapshot year."""
