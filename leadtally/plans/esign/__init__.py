"""Jobs for the e-signature vendor, which bills per signing and delivers one workbook per desk and month."""
