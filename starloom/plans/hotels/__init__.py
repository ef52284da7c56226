"""The hotel collection: one document per hotel, with nested rooms, bookings and guests."""
