@metres($1.latitude, $1.longitude, $2.latitude, $2.longitude)
