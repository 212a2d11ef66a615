"""Outpatient visits: new and repeat patients, reach, conversion and double bookings."""
