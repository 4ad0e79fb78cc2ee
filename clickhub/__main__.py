from clickhub.cli import main

main()
